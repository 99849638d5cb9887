"""Analyses kept current while new recorded documents arrive as a stream."""
