"""Distributed next-round pairing for many tournaments of any size.

``fields`` determines which tournaments can be paired, ``draw`` pairs first rounds, ``brackets`` pairs later
rounds and ``sheets`` assembles the result. ``blocks`` partitions a large field across tasks, ``seams``
resolves pairs that cross block boundaries, and ``matching`` holds the algorithms that run within a task.
"""
