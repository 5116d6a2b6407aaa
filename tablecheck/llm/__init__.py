"""Preparing text corpora for language-model training.

One module per operation: functions from DataFrame to DataFrame, and one that
applies them to a folder of tables.
"""
