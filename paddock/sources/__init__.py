"""Typed scans of the stored tables and the landed feed, and the sinks that write reports and result tables."""
