"""Operators that prepare text for training language models."""

from chunkwise.workspace import ship_with_tasks

ship_with_tasks(__name__)
