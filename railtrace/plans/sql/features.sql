-- The one-minute feature table over loco_samples (DuckDB); {bucket} is the bucket expression.
WITH clean0 AS (
    SELECT
        locoid,
        devicetime,
        faultnum,
        CASE WHEN isnan(latitude) THEN NULL ELSE latitude END::DOUBLE AS lat,
        CASE WHEN isnan(longitude) THEN NULL ELSE longitude END::DOUBLE AS lon,
        CASE WHEN isnan(gpsspeed) THEN NULL ELSE gpsspeed END::DOUBLE AS gpsspeed,
        CASE WHEN isnan(xspeedloco) THEN NULL ELSE xspeedloco END::DOUBLE AS xspeedloco,
        CASE WHEN isnan(xtempmotor1_1) THEN NULL ELSE xtempmotor1_1 END::DOUBLE AS xtempmotor1_1,
        CASE WHEN isnan(xtempmotor1_2) THEN NULL ELSE xtempmotor1_2 END::DOUBLE AS xtempmotor1_2,
        CASE WHEN isnan(xtempmotor2_1) THEN NULL ELSE xtempmotor2_1 END::DOUBLE AS xtempmotor2_1,
        CASE WHEN isnan(xtempmotor2_2) THEN NULL ELSE xtempmotor2_2 END::DOUBLE AS xtempmotor2_2,
        CASE WHEN isnan(xtempmotor3_1) THEN NULL ELSE xtempmotor3_1 END::DOUBLE AS xtempmotor3_1,
        CASE WHEN isnan(xtempmotor3_2) THEN NULL ELSE xtempmotor3_2 END::DOUBLE AS xtempmotor3_2,
        CASE WHEN isnan(xatmp1oeltr_1) THEN NULL ELSE xatmp1oeltr_1 END::DOUBLE AS xatmp1oeltr_1,
        CASE WHEN isnan(xatmp1oeltr_2) THEN NULL ELSE xatmp1oeltr_2 END::DOUBLE AS xatmp1oeltr_2,
        CASE WHEN isnan(xatmp2oeltr_1) THEN NULL ELSE xatmp2oeltr_1 END::DOUBLE AS xatmp2oeltr_1,
        CASE WHEN isnan(xatmp2oeltr_2) THEN NULL ELSE xatmp2oeltr_2 END::DOUBLE AS xatmp2oeltr_2,
        CASE WHEN isnan(xuprim_1) THEN NULL ELSE xuprim_1 END::DOUBLE AS xuprim_1,
        CASE WHEN isnan(xiprim_1) THEN NULL ELSE xiprim_1 END::DOUBLE AS xiprim_1,
        CASE WHEN isnan(xaibur) THEN NULL ELSE xaibur END::DOUBLE AS xaibur,
        CASE WHEN isnan(xadrucktr_1) THEN NULL ELSE xadrucktr_1 END::DOUBLE AS xadrucktr_1,
        CASE WHEN isnan(xadrucktr_2) THEN NULL ELSE xadrucktr_2 END::DOUBLE AS xadrucktr_2,
        CASE WHEN isnan(xadrucksr_1) THEN NULL ELSE xadrucksr_1 END::DOUBLE AS xadrucksr_1,
        CASE WHEN isnan(xadrucksr_2) THEN NULL ELSE xadrucksr_2 END::DOUBLE AS xadrucksr_2,
        CASE WHEN isnan(xprautobkln) THEN NULL ELSE xprautobkln END::DOUBLE AS xprautobkln,
        CASE WHEN isnan(xpressurecv_1) THEN NULL ELSE xpressurecv_1 END::DOUBLE AS xpressurecv_1,
        CASE WHEN isnan(xpressurecv_2) THEN NULL ELSE xpressurecv_2 END::DOUBLE AS xpressurecv_2,
        CASE WHEN isnan(xenergkwh_plus) THEN NULL ELSE xenergkwh_plus END::DOUBLE AS xenergkwh_plus,
        CASE WHEN isnan(odometerK) THEN NULL ELSE odometerK END::DOUBLE AS odometerK,
        CASE WHEN isnan(xu_battery) THEN NULL ELSE xu_battery END::DOUBLE AS xu_battery,
        CASE WHEN isnan(xte_be_loco) THEN NULL ELSE xte_be_loco END::DOUBLE AS xte_be_loco
    FROM {source}
    WHERE devicetime IS NOT NULL
),
clean AS (
    SELECT *,
        CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lat END AS latitude,
        CASE WHEN lat = 0 AND lon = 0 THEN NULL ELSE lon END AS longitude
    FROM clean0
),
buckets AS (
    SELECT
        locoid,
        {bucket} AS ts,
        avg(gpsspeed) AS avg_speed,
        max(gpsspeed) AS max_speed,
        avg(xspeedloco) AS avg_speed_loco,
        max(xspeedloco) AS max_speed_loco,
        avg(CASE WHEN gpsspeed > 5 THEN 1.0 ELSE 0.0 END) AS pct_moving,
        avg(latitude) AS avg_lat,
        avg(longitude) AS avg_lon,
        count(latitude)::DOUBLE / count(*)::DOUBLE AS gps_availability,
        avg(xtempmotor1_1) AS temp_motor1_1_mean,
        max(xtempmotor1_1) AS temp_motor1_1_max,
        stddev_samp(xtempmotor1_1) AS temp_motor1_1_std,
        avg(xtempmotor1_2) AS temp_motor1_2_mean,
        max(xtempmotor1_2) AS temp_motor1_2_max,
        avg(xtempmotor2_1) AS temp_motor2_1_mean,
        max(xtempmotor2_1) AS temp_motor2_1_max,
        avg(xtempmotor2_2) AS temp_motor2_2_mean,
        max(xtempmotor2_2) AS temp_motor2_2_max,
        avg(xtempmotor3_1) AS temp_motor3_1_mean,
        max(xtempmotor3_1) AS temp_motor3_1_max,
        avg(xtempmotor3_2) AS temp_motor3_2_mean,
        max(xtempmotor3_2) AS temp_motor3_2_max,
        avg(xatmp1oeltr_1) AS temp_trans1_1_mean,
        max(xatmp1oeltr_1) AS temp_trans1_1_max,
        avg(xatmp1oeltr_2) AS temp_trans1_2_mean,
        max(xatmp1oeltr_2) AS temp_trans1_2_max,
        avg(xatmp2oeltr_1) AS temp_trans2_1_mean,
        max(xatmp2oeltr_1) AS temp_trans2_1_max,
        avg(xatmp2oeltr_2) AS temp_trans2_2_mean,
        max(xatmp2oeltr_2) AS temp_trans2_2_max,
        avg(xuprim_1) AS current_u_mean,
        max(xuprim_1) AS current_u_max,
        stddev_samp(xuprim_1) AS current_u_std,
        avg(xiprim_1) AS current_i_mean,
        max(xiprim_1) AS current_i_max,
        avg(xaibur) AS current_bur_mean,
        max(xaibur) AS current_bur_max,
        avg(xadrucktr_1) AS pressure_tr1_mean,
        min(xadrucktr_1) AS pressure_tr1_min,
        stddev_samp(xadrucktr_1) AS pressure_tr1_std,
        avg(xadrucktr_2) AS pressure_tr2_mean,
        min(xadrucktr_2) AS pressure_tr2_min,
        avg(xadrucksr_1) AS pressure_sr1_mean,
        avg(xadrucksr_2) AS pressure_sr2_mean,
        avg(xprautobkln) AS pressure_brake_mean,
        avg(xpressurecv_1) AS pressure_cv1_mean,
        avg(xpressurecv_2) AS pressure_cv2_mean,
        max(xenergkwh_plus) - min(xenergkwh_plus) AS energy_consumption,
        max(odometerK) - min(odometerK) AS distance_km,
        avg(xu_battery) AS battery_volt_mean,
        min(xu_battery) AS battery_volt_min,
        avg(xte_be_loco) AS temp_be_loco_mean,
        sum(CASE WHEN faultnum > 0 THEN 1 ELSE 0 END)::BIGINT AS fault_count,
        max(faultnum) AS max_faultnum,
        count(*)::BIGINT AS sample_count
    FROM clean
    GROUP BY ALL
)
SELECT *,
    CASE WHEN distance_km > 0.1 THEN energy_consumption / distance_km END AS energy_efficiency,
    temp_motor1_1_mean - lag(temp_motor1_1_mean) OVER (PARTITION BY locoid ORDER BY ts) AS temp_motor1_1_rate
FROM buckets
