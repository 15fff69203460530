-- The counts behind the two basic quality rules, for each document.
with split as (
    select
        doc_id,
        coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(coalesce(text, ''), chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
repeated_windows as (
    select doc_id, first_word
    from split, unnest(range(1, len(words) - 3)) as starts(first_word)
    qualify count(*) over (partition by doc_id, array_to_string(words[first_word:first_word + 4], ' ')) > 1
),
repeated_words as (
    select doc_id, count(distinct first_word + step) as n
    from repeated_windows, range(5) as steps(step)
    group by doc_id
)
select
    doc_id,
    len(words) as n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from split left join repeated_words using (doc_id)
