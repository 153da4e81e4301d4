"""Operations of a training-data pipeline: cleaning, deduplicating, encoding
and packing a corpus, and searching its vectors.

Every operator is a function over DataFrames; ``quarry.llm.jobs`` runs each one
over a folder of tables.
"""
