"""Entry points that read topics and write topics and tables.

A streaming job takes a session and a ``JobConfig`` and returns its running query. It can be stopped
at any moment and resumes from the same locations.
"""
