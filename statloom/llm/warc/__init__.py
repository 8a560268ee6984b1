"""Web archives in the WARC format (ISO 28500): writing pages, reading records, and assembling them into captures."""
