SELECT DISTINCT lower(term) AS term, reason,
       '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(term)) || '($|[^\p{L}\p{Nd}])' AS whole_word
FROM remark_terms
WHERE term <> ''
