"""Training-data operators: packing, extraction, archiving, scoring, joins, tokenizing, fingerprints, dedup and search.

Each module holds one operator on DataFrames with its own parameters;
:mod:`riskfold.llm.jobs` applies them to whole tables.
"""
