"""End-to-end jobs built from the operators, and the stored raw table."""
