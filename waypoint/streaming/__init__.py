"""Streaming reports: raw table folders read as streams into small versioned output tables."""
