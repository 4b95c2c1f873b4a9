"""Uplift modelling: estimate the effect of promotions on retention."""
