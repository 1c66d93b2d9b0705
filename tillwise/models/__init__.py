"""Machine learning models for customers, sessions and channels.

Train/test splits are chronological, never random, so test metrics reflect performance on future data.
"""
