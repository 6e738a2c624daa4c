"""Analyses of the refined data. Each takes a session and a location (see ``Datasets``)."""
