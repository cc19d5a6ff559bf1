"""Preparation of text for language-model training.

Extraction, scoring, filtering, near-duplicate removal, benchmark
decontamination, source mixing and token output.  Every operator is a function
from DataFrames to a DataFrame; nothing else in the library imports this
package.
"""
