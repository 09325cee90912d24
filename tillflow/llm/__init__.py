"""Operators that turn raw documents and web pages into training data.

Every operator is a function from a DataFrame to a DataFrame. ``jobs`` holds the jobs over a
folder of tables. Nothing else in the library imports this package.
"""
