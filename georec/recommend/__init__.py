"""Rating prediction and recommendation. Ratings are rows of ``user_id, item_id, rating``."""
