-- Posts whose text has a term of spec 1002 as a whole word, case ignored.
WITH t AS (SELECT list_transform(list_filter(string_split_regex(coalesce(terms, ''), '\s+'), lambda x: x <> ''), lambda x: regexp_replace(lower(x), '^[#@]', '')) AS terms FROM capture_specs WHERE spec_id = 1002)
SELECT p.id, p.text FROM posts p, t WHERE len(list_intersect(regexp_split_to_array(lower(p.text), '[^\p{L}\p{M}\p{N}_]+'), t.terms)) > 0
