"""Test data, assertion helpers, and simple, unoptimised reference models for validating the library."""
