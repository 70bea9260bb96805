"""DuckDB SQL for the corpus job output columns that do not depend on a trained model."""

UNIGRAM_SCORES_SQL = r"""
with tokens as (
    select doc_id, crc32(doc_id::varchar) % 7 = 2 as held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), '')) as token
    from documents
),
counts as (select token, count(*) as c from tokens where not held_out group by token),
totals as (select coalesce(sum(c), 0)::bigint as n, count(*) as v from counts)
select doc_id, held_out, count(*) as n_tokens, count(c) as n_known, n as train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) as base_score
from tokens left join counts using (token), totals
group by doc_id, held_out, n
"""

TEXT_METRICS_SQL = r"""
with parts as (
    select doc_id, coalesce(text, '') as body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(body, chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from parts),
windows as (
    select doc_id, place,
        word || ' ' || lead(word) over ahead || ' ' || lead(word, 2) over ahead as three
    from words window ahead as (partition by doc_id order by place)
),
repeated as (
    select doc_id, place from windows where three is not null
    qualify count(*) over (partition by doc_id, three) > 1
),
covered as (
    select doc_id, count(distinct place + step) as n
    from repeated, range(3) as steps(step) group by doc_id
)
select doc_id, len(words) as n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from parts left join covered using (doc_id)
"""
