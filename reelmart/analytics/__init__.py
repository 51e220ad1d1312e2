"""Analyses of people, collaborations, seasons and ratings."""
