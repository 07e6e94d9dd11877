"""The small models that the classifiers fit on a bounded sample and apply within tasks."""
