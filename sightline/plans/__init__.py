"""Composed plans: consolidation, cleaning, analyses, charts and exploration views."""
