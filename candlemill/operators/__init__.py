"""Order-dependent operators that stay parallel under heavy key skew."""
