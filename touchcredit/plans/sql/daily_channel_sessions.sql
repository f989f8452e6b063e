-- Sessions, purchasing sessions and revenue per session date and mapped entry channel.
SELECT event_date,
  CASE lower(regexp_replace(channel_medium, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    WHEN 'organic' THEN 'organic_search' WHEN 'cpc' THEN 'paid_search' WHEN '(direct)' THEN 'direct'
    WHEN '(none)' THEN 'direct' WHEN 'social' THEN 'social' WHEN 'email' THEN 'email'
    WHEN 'referral' THEN 'referral' WHEN 'display' THEN 'display' WHEN 'affiliate' THEN 'affiliate'
    ELSE 'other' END AS channel,
  count(*) AS sessions,
  count(*) FILTER (WHERE has_purchase = 1) AS purchasing_sessions,
  coalesce(sum(purchase_value), 0.0) AS revenue
FROM sessions
GROUP BY ALL
