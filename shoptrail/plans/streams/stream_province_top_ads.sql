-- uses: province_top_ads
SELECT * FROM province_top_ads
