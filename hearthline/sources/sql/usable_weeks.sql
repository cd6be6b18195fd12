SELECT observation_date, trim(observation_value)::DOUBLE AS rate
FROM weekly_rates
WHERE regexp_full_match(observation_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
