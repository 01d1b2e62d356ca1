"""Warehouse reports: the six standard reports, additional sales analyses and fast approximations."""
