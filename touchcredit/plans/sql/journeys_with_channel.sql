SELECT user_id, journey_path, channel_list, has_conversion, conversion_value, journey_length
FROM journeys WHERE list_contains(channel_list, 'paid_search')
