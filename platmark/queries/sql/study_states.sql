SELECT unnest(['OR', 'WA', 'ID', 'MT']) AS state
