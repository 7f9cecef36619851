"""Prepare a corpus for training a language model.

Each top-level module implements one generic DataFrame operator. ``kernels`` contains the array
routines that run on executors, and ``queries`` applies the operators to a folder of tables.
"""
