"""Reference SQL (DuckDB) of the jobs in ``trade``."""

BOOKS_BOUGHT_TOGETHER = """
with bought as (select distinct o.member_id, r.isbn from book_orders o join order_rows r using (order_no) where o.member_id is not null and r.quantity > 0),
pairs as (select a.isbn, b.isbn as other_isbn, count(*) as common_buyers from bought a join bought b on a.member_id = b.member_id and a.isbn <> b.isbn group by all),
ranked as (select *, row_number() over (partition by isbn order by common_buyers desc, other_isbn) as rank from pairs)
select r.isbn, cast(rank as int) as rank, other_isbn, title as other_title, common_buyers, common_buyers / (select count(*) from bought b where b.isbn = r.isbn) as share
from ranked r left join books on books.isbn = other_isbn where rank <= 10
"""

# every copy is a row here, numbered on its side
RESTOCK_TRANSFER_PLAN = """
with start as (select shop_id, isbn, sum(coalesce(quantity, 0)) as q from (select distinct * from stock_levels) group by all),
sold as (select shop_id, isbn, -sum(quantity) as q from (select distinct * from order_rows) join (select distinct order_no, shop_id from book_orders) using (order_no) group by all),
stock as (select shop_id, isbn, cast(sum(q) as bigint) as q from (select * from start union all select * from sold) where shop_id in (select shop_id from shops) group by all),
copies as (select isbn, shop_id, q < 0 as needs, unnest(range(abs(q))) as i from stock where q <> 0),
numbered as (select *, row_number() over (partition by isbn, needs order by shop_id, i) as k from copies)
select s.isbn, s.shop_id as from_shop, n.shop_id as to_shop, count(*) as quantity
from numbered s join numbered n on s.isbn = n.isbn and s.k = n.k and n.needs and not s.needs group by all
"""

AUTHOR_SALES_BY_YEAR = """
with sums as (select author_id, year(order_date) as year, first_name || ' ' || last_name as name, sum(quantity) as copies,
    sum(quantity * coalesce(price, 0)) as revenue
  from (select distinct * from order_rows) join (select distinct order_no, order_date from book_orders) using (order_no)
  join (select distinct * from book_authors) using (isbn) join authors using (author_id) group by all)
select author_id, cast(year as int) as year, name, copies, revenue,
  cast(row_number() over (partition by year order by revenue desc, author_id) as int) as rank from sums
"""

CITY_MEMBER_REACH = """
with total as (select count(distinct member_id) as n from members)
select city, count(distinct member_id) as buyers, (select n from total) as members_total, 100.0 * count(distinct member_id) / nullif((select n from total), 0) as reach
from book_orders join shops using (shop_id) group by city
"""

MEMBER_RETENTION = """
with active as (select distinct member_id, date_trunc('quarter', order_date) as q from book_orders where member_id is not null),
began as (select member_id, min(q) as cohort from active group by member_id),
sizes as (select cohort, count(*) as members from began group by cohort),
every as (select cohort, members, unnest(generate_series(cohort, (select max(q) from active), interval 3 month)) as q from sizes)
select cast(cohort as date) as cohort, cast(date_diff('quarter', cohort, q) as int) as quarters_later, members, count(member_id) as active, 100.0 * count(member_id) / members as share
from every left join (select * from active join began using (member_id)) using (cohort, q) group by cohort, q, members
"""

REFERRAL_REVENUE = """
with recursive m as (select distinct member_id, referred_by from members),
up as (select member_id, referred_by as at, [referred_by] as chain from m where referred_by in (select member_id from m) and referred_by <> member_id
  union all select up.member_id, m.referred_by, list_append(chain, m.referred_by) from up join m on m.member_id = up.at
  where m.referred_by in (select member_id from m) and m.referred_by <> up.member_id and not list_contains(chain, m.referred_by)),
spent as (select member_id, sum(quantity * coalesce(price, 0)) as spent
  from (select distinct * from order_rows) join (select distinct order_no, member_id from book_orders) using (order_no) group by member_id)
select m.member_id, count(*) filter (len(chain) = 1) as direct, count(up.at) as recruits, cast(coalesce(sum(spent), 0) as decimal(31,2)) as revenue
from m left join up on up.at = m.member_id left join spent on spent.member_id = up.member_id group by m.member_id
"""

# prices in cents, so that all division is whole
SALES_SCATTER_GRID = """
with d as (select cast(r.price * 100 as bigint) as paid, cast(b.price * 100 as bigint) as list, b.pub_year as year, language from (select distinct * from order_rows) r join books b using (isbn)),
ends as (select min(paid) a, max(paid) b, min(list) c, max(list) d, min(year) e, max(year) f from d),
bins as (select language, cast(least(9, (paid - a) * 10 // (b - a)) as int) + 1 as p, cast(least(9, (list - c) * 10 // (d - c)) as int) + 1 as l,
  cast(least(9, (year - e) * 10 // (f - e)) as int) + 1 as y from d, ends),
pairs as (select 'paid' as x, 'list' as y, language, p as x_bin, l as y_bin from bins union all select 'paid', 'year', language, p, y from bins
  union all select 'list', 'year', language, l, y from bins)
select *, count(*) as n from pairs where x_bin is not null and y_bin is not null group by all
"""
