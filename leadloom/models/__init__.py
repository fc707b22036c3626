"""Models for scoring, buyer segments, recommendations, campaign selection and customer matching."""
