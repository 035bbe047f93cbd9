"""Classifiers trained on decided attempts to flag likely fake fails among undecided ones."""
