"""Operators that turn raw web text into language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame``; ``queries``
applies them to the tables of a data folder. Nothing outside this subpackage
imports it.
"""
