-- uses: enrich_trips
SELECT * EXCLUDE (pickup_day_of_week_iso, is_store_and_forward, extra_amount, mta_tax_amount,
        improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount,
        cbd_congestion_fee_amount),
    extra_amount + mta_tax_amount + improvement_surcharge_amount + if(vendor_key = 1, 0,
        congestion_surcharge_amount + airport_fee_amount + cbd_congestion_fee_amount)
        AS surcharges_amount
FROM enrich_trips
