"""Operators that turn crawled text into training data for language models.

Nothing else in Wardline imports this package. Its operators take DataFrames with `doc_id` and
`text` and select their input columns explicitly, so extra columns cannot cause name collisions.
"""
