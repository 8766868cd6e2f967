"""Models trained on ratings, abstracts and clicks."""
