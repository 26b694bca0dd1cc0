"""Operators that clean, score and encode text collections before language models are trained on them."""
