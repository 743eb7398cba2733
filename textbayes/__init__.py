"""A multinomial naive Bayes text classifier built on Spark DataFrames.

Documents are read from directory trees or tables, counted per class into a
model of two distributed tables, scored with built-in Spark functions and
evaluated with per-class, macro and micro precision, recall and F1.
"""
