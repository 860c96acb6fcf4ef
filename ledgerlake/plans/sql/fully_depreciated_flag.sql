-- Zero book value flag per register key.
SELECT DISTINCT company_code, asset, subnumber,
    CASE WHEN current_book_value = 0 THEN 'Yes' ELSE 'No' END AS without_remaining_useful_life
FROM fa_register
