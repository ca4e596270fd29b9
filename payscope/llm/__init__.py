"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a bigint `doc_id` and a string `text`, and follow these rules:

- Null text is treated as an empty string. Text of any length is processed without truncation.
- Other columns pass through, including nulls. An output column overwrites any input column with
  the same name; extra input columns do not otherwise affect an operator.
- Empty input produces an empty result with the usual schema.
- Operators that evaluate each text independently return one result per row, including duplicates.
- Operators that compare documents treat rows with the same `doc_id` as one document, represented
  by the row with the minimum `text`. Rows with a null id skip comparison and pass through
  unchanged. Ties between identical texts are broken by the lowest id.
"""
