-- Detail bronze: canonical ids, repeated-header columns named apart, blank location and plant as NULL.
SELECT cocd, CASE WHEN regexp_matches(asset, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(asset, '\.0$', ''), '0'), ''), '0') ELSE asset END AS asset, CASE WHEN regexp_matches(sno, '^[0-9]+(\.0)?$') THEN coalesce(nullif(ltrim(regexp_replace(sno, '\.0$', ''), '0'), ''), '0') ELSE sno END AS sno, cost_ctr,
    CASE WHEN trim(location) = '' THEN NULL ELSE location END AS location,
    CASE WHEN trim(plnt) = '' THEN NULL ELSE plnt END AS plnt,
    depstart, eul, arul, cumacquisval, cumacquisval_1 AS cumacquisval1, depfys, depfys_1 AS depfys1,
    bkval_fys, bkval_fys_1 AS bkval_fys1
FROM fa_detail
