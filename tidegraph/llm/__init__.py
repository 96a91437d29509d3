"""Operators that turn raw text and web pages into language-model training data.

``queries`` holds a function of ``(spark, data_dir)`` per operator; the other
modules hold the operators themselves, as functions of DataFrames.
"""
