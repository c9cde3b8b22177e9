"""Document jobs: blank-line blocks, and the ICD-10 code dictionary of the coding guidelines."""

from __future__ import annotations

from claimlens.operators import text as X
from claimlens.session import job_folder, shared_root
from claimlens.sources.tables import Tables


def text_blocks(spark, base_dir):
    """Each document split into blank-line blocks with a heading and cleaned body lines."""
    return X.text_blocks(Tables(spark, base_dir).documents)


def code_dictionary_extraction(spark, base_dir, output: str | None = None):
    """ICD-10 codes in each block's body of the coding guidelines under its heading, also written as CSV."""
    output = output or job_folder(spark, "code_dictionary")
    shared_root(spark)  # names the checkpoint folder
    # Kept once for the file and for the caller, so the documents are searched once.
    table = X.code_dictionary(X.joined_pages(Tables(spark, base_dir).guideline_pages)).checkpoint(eager=True)
    X.write_code_dictionary(table, output)
    return table
