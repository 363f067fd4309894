-- Every field of every record as each type, null where it does not fit.
-- with: staged_lines
SELECT *,
  [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE)),
      try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS doubles,
  [if(doubles[i] % 1 = 0, try_cast(f AS BIGINT), NULL) FOR f, i IN fields] AS integers,
  [if(strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f, try_cast(f AS TIMESTAMP), NULL) FOR f IN fields]
    AS times
FROM staged_lines WHERE line_no > 0
