"""Plain-SQL definitions of corpus queries over the table `documents`, in DuckDB's dialect.

They state a result as directly as SQL can, with no regard for scale. The tests compare the queries with them.
"""

EXACT_DEDUP_SQL = """
select doc_id,
       max(doc_id) over copies as keep_id,
       count(*) over copies as group_size,
       doc_id is not distinct from max(doc_id) over copies as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
"""

PASSAGE_DEDUP_SQL = r"""
with split as materialized (
    select row_number() over () as line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select line, doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place
    from split
), windowed as (
    select *, case when place + 12 <= n_words then string_agg(word, ' ') over ahead end as passage
    from placed
    window ahead as (partition by line order by place rows between current row and 12 following)
), judged as (
    select *, coalesce(passage is not null and doc_id > min(doc_id) over (partition by passage), false) as repeats
    from windowed
), marked as (
    select line, place, word, bool_or(repeats) over (partition by line order by place rows 12 preceding) as removed
    from judged
), remaining as (
    select line, count(*) as n_kept, string_agg(word, ' ' order by place) as kept
    from marked
    where not removed
    group by line
)
select doc_id,
       len(words) as n_words,
       len(words) - coalesce(n_kept, 0) as n_removed,
       sha256(coalesce(kept, '')) as kept_sha256
from split left join remaining using (line)
"""
