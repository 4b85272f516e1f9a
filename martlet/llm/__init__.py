"""Operators that turn raw documents, pages, vectors and messages into training data."""
