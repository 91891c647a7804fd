"""Operators for preparing language-model training data at corpus scale.

Selection, de-duplication, decontamination, token accounting, chat formatting,
licence detection, vector search and sequence packing.  ``jobs`` binds each
operator to the table folder with the parameters used in production.
"""
