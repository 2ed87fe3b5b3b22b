"""Runs a fleet of agents as a single job, dispatching records from named sources to named outputs."""
