"""DataFrame operators that stay distributed under heavy key skew."""
