"""quarry: data-mining jobs for a shop's tables, written as Spark DataFrame plans.

Modules:
  sources    readers and writers for the text formats and versioned tables
  functions  column expressions shared by the operators (parsing, arrays, hashing)
  operators  sparse linear algebra, itemsets, set similarity, term weighting,
             clustering and matrix factorisation over DataFrames
  plans      the jobs over the shop tables, one function per job
  streaming  incremental versions of the jobs fed by Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
