SELECT *,
       regexp_full_match(description, '[0-9]+') OR regexp_matches(lower(description),
           -- The remark keywords.
           '\?|add|adjust|amazon|away|breakage|broken|can''t|cant|cargo order|check|coded|counted|'
           || 'crack|crush|dagamed|damage|did|display|dotcom|ebay|error|fault|fix|for online|found|'
           || 'historic|imported|incorr|lost|mailout|manual|marked|michel oops|missing|mix up|'
           || 'mixed|mouldy|not|problem|put aside|rusty|sample|set|showroom|smashed|smell|sold as|'
           || 'test|throw|to push|unsaleable|wet|wrong') AS is_problem,
       regexp_replace(description, '[^0-9]', '', 'g') AS extracted_code,
       contains(lower(description), 'came coded as') AS is_coded_as
FROM @input
