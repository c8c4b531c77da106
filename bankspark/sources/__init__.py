"""Read the bank's tables and commit changes to them."""
