"""DataFrame-to-DataFrame operators of the recommender's data work."""
