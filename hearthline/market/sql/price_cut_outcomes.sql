SELECT property_sub_type,
    CASE
        WHEN price_reduction_pct > 7 THEN 'over 7%'
        WHEN price_reduction_pct > 3 THEN 'up to 7%'
        WHEN price_reduction > 0 THEN 'up to 3%'
        WHEN price_reduction = 0 THEN 'unchanged'
        ELSE 'raised'
    END AS price_cut,
    count(*) AS sales_count,
    median(days_on_market) AS median_dom,
    median(list_to_close_ratio) AS median_list_to_close,
    median(close_to_original_list_ratio) AS median_close_to_orig,
    count(*) / sum(count(*)) OVER (PARTITION BY property_sub_type) AS sales_share
FROM valid_sales
WHERE original_list_price IS NOT NULL AND property_sub_type IS NOT NULL
GROUP BY property_sub_type, price_cut
