"""Query plan building blocks shared by the operators, designed to handle key skew."""
