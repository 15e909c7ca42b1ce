"""Preparing text, page and vector collections for training language models.

Each module holds one operator on DataFrames with its own column parameters; ``queries``
applies them to a folder of tables.  Operators read only the columns named to them, so
other columns may have any names.
"""
