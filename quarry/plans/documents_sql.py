"""DuckDB statements for the document text rules, over a view named ``documents``."""

DOCUMENT_ACCENT_FOLD_SQL = r"""SELECT doc_id,
       regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g') AS text_folded
FROM documents"""

DOCUMENT_TEXT_NORMALIZE_SQL = r"""SELECT doc_id,
       trim(upper(regexp_replace(regexp_replace(regexp_replace(strip_accents(coalesce(text, '--')),
            '[^\x00-\x7F]', '', 'g'), '[^\x20-\x7E]', '', 'g'), ' {2,}', '', 'g'))) AS text_norm
FROM documents"""
