"""Models and reports as DataFrame transformations. None of them modifies a table."""
