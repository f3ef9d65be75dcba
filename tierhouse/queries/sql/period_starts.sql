[
    {grain: 'day', period_start: @utc_day($input)},
    {grain: 'week', period_start: date_trunc('week', @utc_day($input))::DATE},
    {grain: 'month', period_start: date_trunc('month', @utc_day($input))::DATE},
    {grain: 'total', period_start: NULL}
]
