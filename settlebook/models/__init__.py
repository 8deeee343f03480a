"""Models trained on the book to cross-check the fixed rules."""
