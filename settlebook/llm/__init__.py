"""Operators that turn raw documents and chat logs into training data for language models."""
