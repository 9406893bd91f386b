"""Composed jobs: the rail-punctuality cleaning run, its audit report and the registered queries."""
