-- Both ratios against their medians.
SELECT ticker, sector_name, pe_ratio, pb_ratio,
       median(pe_ratio) OVER () AS median_pe, median(pb_ratio) OVER () AS median_pb,
       if(pe_ratio <= median_pe,
          if(pb_ratio <= median_pb, 'deep value', 'cheap earnings'),
          if(pb_ratio <= median_pb, 'cheap book', 'premium')) AS quadrant
FROM {{screens/rounded_valuation}}
WHERE pe_ratio > 0 AND pb_ratio > 0
