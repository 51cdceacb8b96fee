"""Reusable DataFrame operators the funnel reports are composed of."""
