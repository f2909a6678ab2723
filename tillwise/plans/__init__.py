"""Query patterns for large or skewed data: salted joins, range splits and block-wise cogroups."""
