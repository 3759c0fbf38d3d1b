"""Reference SQL for the drift of landed values."""

# Compares each week with all rows landed before it, one pair of distributions at a time.
LANDING_DRIFT_SQL = """
with landed as (
    select 'pickups.volume_l' as column_name, loaded_at, volume_l as x, null as s from pickups
    union all select 'pickups.temperature_c', loaded_at, temperature_c, null from pickups
    union all select 'pickups.distance_km', loaded_at, distance_km, null from pickups
    union all select 'batches.ph', loaded_at, ph, null from batches
    union all select 'batches.status', loaded_at, null, status from batches
    union all select 'batches.rejection_reason', loaded_at, null, rejection_reason from batches
),
cells as (
    select column_name, date_trunc('week', loaded_at)::date as week, case when not isnan(x) then x end as x, s from landed
),
compared as (
    select w.column_name, w.week, c.week = w.week as own, c.x, c.s, c.x is null and c.s is null as missing
    from (select distinct column_name, week from cells) w
    join cells c on c.column_name = w.column_name and c.week <= w.week
),
sizes as (
    select column_name, week,
        count(*) filter (own) as n, count(*) filter (not own) as n_before,
        count(*) filter (own and missing) as gone, count(*) filter (not own and missing) as gone_before
    from compared group by all
),
counted as (
    select column_name, week, x, s, count(*) filter (own) as n, count(*) filter (not own) as n_before
    from compared where not missing group by all
),
running as (
    select *, sum(n) over sorted as up_to, sum(n_before) over sorted as up_to_before
    from counted window sorted as (partition by column_name, week order by x)
),
gaps as (
    select r.column_name, r.week,
        max(abs(up_to / (z.n - gone) - up_to_before / (z.n_before - gone_before))) filter (s is null) as numbers,
        sum(abs(r.n / (z.n - gone) - r.n_before / (z.n_before - gone_before))) filter (s is not null) / 2 as texts
    from running r join sizes z using (column_name, week)
    where z.n > gone and z.n_before > gone_before group by all
)
select column_name, week as week_start, 100.0 * gone / n as missing_pct, 100.0 * gone_before / n_before as missing_pct_before,
    coalesce(numbers, texts) as drift
from sizes left join gaps using (column_name, week) where n_before > 0
"""
