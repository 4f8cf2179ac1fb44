"""Feature profiles, training, scoring and the named jobs built from the operators."""
