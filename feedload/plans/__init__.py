"""Composite loads: one or many batch days of several feeds into the ODS."""
